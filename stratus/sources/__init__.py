"""Sources and sinks: table readers, the city catalog, the table store, fetch and JDBC."""
