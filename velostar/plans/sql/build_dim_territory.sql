SELECT territory_id, territory_name, country_region_code FROM dim_territory
