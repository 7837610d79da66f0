"""Models trained on historical behaviour: recommendations, purchase propensity, segmentation and uplift."""
