"""Hot spot analysis: aggregate events into a space-time cube and score its cells with Getis-Ord Gi*."""
