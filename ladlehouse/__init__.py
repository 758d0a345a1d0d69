"""An incremental warehouse for a food-delivery business, built from Spark DataFrames."""
