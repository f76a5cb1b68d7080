"""Rating prediction models: training, scoring, tuning and error analysis."""
