"""Reading input tables, size-checked broadcasts, table writers and the JSON record format."""
