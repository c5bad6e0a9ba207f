"""Sources and sinks: input tables, stored results, the water service and databases."""
