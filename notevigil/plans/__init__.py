"""End-to-end jobs composed from the operators: analysis, reporting and report maintenance."""
