"""Column expressions for timestamps, number parsing, AQI breakpoints and regression metrics."""
