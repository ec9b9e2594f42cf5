SELECT * FROM landed_offers
