"""Features and models for games and users, trained with Spark ML and evaluated on later data."""
