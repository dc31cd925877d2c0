-- uses: multi_hub_ranking
SELECT * EXCLUDE (hub) FROM multi_hub_ranking WHERE hub = 'BLR'
