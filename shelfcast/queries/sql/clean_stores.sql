SELECT DISTINCT store_nbr, city, state, type, @whole(cluster) AS cluster
FROM stores
