"""The semantic layer: a reporting view of the star schema, shared measure definitions and the standard reports."""
