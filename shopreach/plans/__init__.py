"""Multi-step pipelines that read one published data layer and publish the next."""
