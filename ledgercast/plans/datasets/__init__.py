"""Training datasets: labels, feature joins and time-based splits that prevent data leakage."""
