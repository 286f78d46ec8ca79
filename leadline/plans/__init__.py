"""Jobs: each reads the delivery tables under a folder and returns its result DataFrame."""
