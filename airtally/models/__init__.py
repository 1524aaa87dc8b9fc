"""Models for imputing missing values and detecting anomalies in the collected data."""
