"""Sources and sinks: landed tables, text exports, sync files and the published report."""
