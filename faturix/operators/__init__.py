"""DataFrame transformations: cleansing, reports, checks and analyses."""
