"""DataFrame -> DataFrame operators: cleaning, profiling, reports, rankings, sketches,
data quality and food-type prediction."""
