"""Column expressions: cohort search, typing, calendar and age banding."""
