-- uses: unified_kpis, flight_counts
SELECT * FROM unified_kpis JOIN flight_counts USING (airline_iata) WHERE NOT contains(metric_name, '|')
