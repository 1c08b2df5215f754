"""Raw CSV exports of car listings: ingestion and price prediction."""
