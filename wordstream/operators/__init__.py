"""DataFrame -> DataFrame transforms; the same code serves tables and streams."""
