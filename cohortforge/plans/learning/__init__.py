"""Models trained on manual labels and lab values, and sampling of notes for annotation."""
