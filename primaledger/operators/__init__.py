"""Generic DataFrame operators, independent of any country or feed."""
