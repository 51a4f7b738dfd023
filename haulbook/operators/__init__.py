"""Generic DataFrame operators that are independent of statement logic and robust to key skew."""
