"""The dimensional model: patient dimension, diagnosis and encounter facts, and the cohort mart."""
