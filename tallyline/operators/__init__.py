"""General-purpose DataFrame operators that give exact results and balanced tasks on skewed data."""
