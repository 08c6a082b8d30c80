"""DataFrame operators that keep sorting, ranking and joins distributed under heavy key skew."""
