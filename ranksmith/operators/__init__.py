"""DataFrame-to-DataFrame operators: ordering, dealers, sheets, ratings,
recommenders, text, models and sketches."""
