"""Storage-agnostic DataFrame transformations. They treat the month as a column instead of looping over months."""
