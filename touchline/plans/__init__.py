"""Jobs that store tables: the all-or-nothing reload, KPI snapshots, views and merges."""
