"""Fixed values of the warehouse model and of the fraud report."""

# Open end of a type-2 history version.
OPEN_END = "5999-12-31 00:00:00"
# Watermark of a source that has never been loaded.
WATERMARK_SEED = "1899-01-01 00:00:00"

# The report's event_type texts, one per rule, as the report has always stored them
# (R1 expired or blocked passport, R2 contract not in force, R3 different cities
# within an hour, R4 amount guessing).
EVENT_TYPES = {
    "R1": "Совершение операции при просроченном или заблокированном паспорте",
    "R2": "Совершение операции при недействующем договоре",
    "R3": "Совершение операций в разных городах в течение одного часа",
    "R4": "Попытка подборка суммы",
}

# Watermark sources, in the order they are reported.
WATERMARK_SOURCES = ("clients", "accounts", "cards", "transactions", "blacklist")
