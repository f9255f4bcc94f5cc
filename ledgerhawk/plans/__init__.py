"""Jobs: the warehouse model, the daily load and the reports built on them."""
