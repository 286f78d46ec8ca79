"""A document read in many blocks gives the rows of one read whole."""

from __future__ import annotations

import json
import random

import pytest

from leadline.sources.landing import read_landing_folder, scan_documents
from leadline.sources.large_documents import scan_large_documents
from tests.compare import same_rows

TRICKY = ['a "quoted" }{ brace', "back\\slash\\", '\\"}', "][", "", "},{", "é}中", "{\"issue_id\": 1}", "\\\\", 'ends with \\"']


def documents():
    """Made-up documents, whole and broken."""
    rng = random.Random(3)
    records = [{"issue_id": f"I-{k}", "status": rng.choice(TRICKY), "branch": rng.choice(TRICKY) * rng.randrange(4), "n": {"a": [{"b": "}"}]}}
               for k in range(300)]
    mixed = [1, "}", *records[:5], [1, {"issue_id": "inner"}], None, *records[5:9], {"x": {}}, {}, [], 'x"', 2.5]
    whole = json.dumps(records, ensure_ascii=False)
    return {"pretty": json.dumps(records, indent=2), "one_line": whole, "mixed": json.dumps(mixed), "bom": "﻿" + json.dumps(records[:3]),
            "spaced": " \n[ " + json.dumps(records[0]) + " \n, " + json.dumps(records[1]) + " ]\n\n", "one": json.dumps(records[:1]),
            "none": "[]", "numbers": "[1, 2]", "blank": " ", "cut": whole[:-1], "cut_inside": whole[:2000], "junk": whole + " x", "bracket": whole + "]",
            "comma": whole[:-1] + ",]", "two": whole + whole, "object": json.dumps(records[0]), "scalar": "7", "no_comma": whole.replace('}, {"issue_id": "I-7"', '} {"issue_id": "I-7"'),
            "lines": "\n".join(map(json.dumps, records[:20])), "double_comma": "[" + json.dumps(records[0]) + ",," + json.dumps(records[1]) + "]"}


@pytest.mark.parametrize("block", ["134217728", "500"])
def test_blocks_give_the_rows_of_whole_documents(spark, tmp_path, block):
    for name, text in documents().items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
    want = scan_documents(read_landing_folder(spark, str(tmp_path))).collect()
    assert {r.file_path.rpartition("/")[2] for r in want} == {f"{n}.json" for n in ("pretty", "one_line", "mixed", "bom", "spaced", "one")}
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    old = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = scan_large_documents(spark, str(tmp_path)).collect()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    same_rows(got, want)
