"""The small models that the corpus operators train and then apply inside their tasks."""
