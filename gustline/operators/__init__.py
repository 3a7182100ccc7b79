"""DataFrame -> DataFrame operators keyed by site, scenario or region."""
