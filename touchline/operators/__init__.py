"""DataFrame -> DataFrame operators: flattening, KPI views, reports, measures and checks."""
