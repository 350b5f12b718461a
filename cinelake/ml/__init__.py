"""Feature pipeline and tree-ensemble predictors of a movie's rating and vote count."""
