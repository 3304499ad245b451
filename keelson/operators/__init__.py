"""DataFrame -> DataFrame operators: profiling, cleaning, fusion, rules, reports."""
