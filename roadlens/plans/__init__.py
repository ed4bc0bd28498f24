"""Query plans: the ten analyses, their breakdowns, approximate versions,
data-quality checks and report layouts, each a function from DataFrames to a
lazy DataFrame."""
