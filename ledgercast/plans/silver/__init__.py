"""Silver layer: five typed, translated and mutually consistent tables, plus a quarantine for rejected records."""
