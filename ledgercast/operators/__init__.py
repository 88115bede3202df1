"""Generic DataFrame transformations with no banking-specific logic. Each handles data skew from hot keys."""
