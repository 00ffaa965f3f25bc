"""Jobs over a folder of store tables: reports, ingests and checks."""
