"""Reports that extend the marts: segments, customer value, sender behaviour, corridors, funding and approximations."""
