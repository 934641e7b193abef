"""Complete reports, searches, panels and rule checks built from the operators."""
