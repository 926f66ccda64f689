"""The warehouse models, from typed staging views to the star schema and its reports."""
