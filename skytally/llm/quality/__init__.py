"""Language identification and quality classification with models trained on labelled documents."""
