"""Sources and sinks: Parquet delivery tables, landing files, the event topic and tenant tables."""
