"""Table operators: typing and aggregating ratings, building the curated
table, ranking, validation, merging deliveries and estimates."""
