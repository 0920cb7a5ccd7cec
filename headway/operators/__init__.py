"""DataFrame operators: flatten, keep-latest, rollups, health, constraints."""
