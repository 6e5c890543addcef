"""Generic DataFrame operators that are independent of the marketplace domain and tolerate heavy key skew."""
