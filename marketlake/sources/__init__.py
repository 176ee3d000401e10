"""Sources and sinks: the data lake, the market-data service, relational databases and exports."""
