"""Rating prediction models: gradient-boosted trees, baseline offsets and latent factors."""
