"""Load property listings from three regions' CSV, JSON and Excel files into one bronze and one silver table."""
