-- Zone volumes of both sides with centroids; zones without a position drop out.
SELECT v.side, v.LocationID, v.volume, c.latitude, c.longitude
FROM zone_volumes v JOIN zone_centroids c ON v.LocationID = c.LocationID
