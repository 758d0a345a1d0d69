"""Statistical models. State that scales with the number of users or restaurants is stored in tables, not in memory."""

from datetime import date

# Models are trained on orders before this date and applied to orders on or after it.
TRAINING_CUTOFF = date(2023, 2, 1)
