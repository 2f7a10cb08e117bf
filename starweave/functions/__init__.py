"""Column expressions shared by the loads: hash draws, ids, dates and money."""
