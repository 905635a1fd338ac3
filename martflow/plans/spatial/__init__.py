"""Market analysis using coordinates and boundary polygons, for cases where district names are not sufficient."""
