"""Sources and sinks: landed tables, file-backed topics and keyed stores."""
