"""DataFrame-to-DataFrame building blocks of the funnel and history jobs."""
