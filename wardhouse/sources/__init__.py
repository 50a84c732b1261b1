"""Sources and sinks: the raw export (Parquet or CSV), stored warehouses and the fact layout."""
