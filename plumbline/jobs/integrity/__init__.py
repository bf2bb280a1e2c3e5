"""Jobs that check rows against other rows, other tables and the registry."""
