"""Sources and sinks: input tables, landed snapshots, warehouse tables, catalog, JDBC."""
