"""Models of buyer behaviour: features built with DataFrames, fitted with MLlib."""
