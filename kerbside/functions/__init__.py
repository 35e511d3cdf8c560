"""Column expressions for UTC time, exact rounding, geospatial data and the JSON wire format."""
