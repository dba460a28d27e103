"""Table access: delivered feeds, month-partitioned snapshot tables, the model registry, the shared work folder."""
