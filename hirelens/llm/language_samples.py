"""A little everyday text in many languages, for the trigrams that mark each of them."""

from __future__ import annotations

SAMPLES = {
    "de": "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und sollen einander im Geist der Brüderlichkeit begegnen. "
    "Ich habe das nicht gewusst, aber wir können es noch einmal versuchen. Was hat er gesagt, als sie nach Hause kam? Es gibt auch viele andere Städte, die man sehr schnell mit dem Zug erreicht. "
    "Für diese Arbeit werden mehr Leute gebraucht, weil die Zeit nur bis zum Ende des Jahres reicht.",
    "en": "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood. "
    "I did not know about this, but we can try it once more. What did he say when she came home? There are also many other cities which you can reach very quickly by train. "
    "More people will be needed for this work, because there is only time until the end of the year.",
    "es": "Todos los seres humanos nacen libres e iguales en dignidad y derechos y, dotados como están de razón y conciencia, deben comportarse fraternalmente los unos con los otros. "
    "Yo no lo sabía, pero podemos intentarlo una vez más. ¿Qué dijo él cuando ella llegó a casa? También hay muchas otras ciudades a las que se puede ir muy rápido en tren. "
    "Hará falta más gente para este trabajo, porque solo hay tiempo hasta el final del año.",
    "fr": "Tous les êtres humains naissent libres et égaux en dignité et en droits. Ils sont doués de raison et de conscience et doivent agir les uns envers les autres dans un esprit de fraternité. "
    "Je ne le savais pas, mais nous pouvons essayer encore une fois. Qu'est-ce qu'il a dit quand elle est rentrée ? Il y a aussi beaucoup d'autres villes où l'on va très vite par le train. "
    "Il faudra plus de gens pour ce travail, parce qu'il ne reste du temps que jusqu'à la fin de l'année.",
    "it": "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza e devono agire gli uni verso gli altri in spirito di fratellanza. "
    "Non lo sapevo, ma possiamo provare ancora una volta. Che cosa ha detto quando lei è tornata a casa? Ci sono anche molte altre città che si possono raggiungere in treno molto velocemente. "
    "Per questo lavoro servirà più gente, perché c'è tempo solo fino alla fine dell'anno.",
    "pt": "Todos os seres humanos nascem livres e iguais em dignidade e em direitos. Dotados de razão e de consciência, devem agir uns para com os outros em espírito de fraternidade. "
    "Eu não sabia disso, mas podemos tentar mais uma vez. O que é que ele disse quando ela chegou a casa? Há também muitas outras cidades às quais se pode ir muito depressa de comboio. "
    "Será preciso mais gente para este trabalho, porque só há tempo até ao fim do ano.",
    "ca": "Tots els éssers humans neixen lliures i iguals en dignitat i en drets. Són dotats de raó i de consciència, i han de comportar-se fraternalment els uns amb els altres. "
    "Jo no ho sabia, però podem provar-ho una vegada més. Què va dir ell quan ella va arribar a casa? També hi ha moltes altres ciutats on es pot anar molt de pressa amb tren. "
    "Caldrà més gent per a aquesta feina, perquè només hi ha temps fins al final de l'any.",
    "ro": "Toate ființele umane se nasc libere și egale în demnitate și în drepturi. Ele sunt înzestrate cu rațiune și conștiință și trebuie să se comporte unele față de altele în spiritul fraternității. "
    "Nu am știut asta, dar putem să mai încercăm o dată. Ce a spus el când ea a ajuns acasă? Sunt și multe alte orașe în care se poate ajunge foarte repede cu trenul.",
    "nl": "Alle mensen worden vrij en gelijk in waardigheid en rechten geboren. Zij zijn begiftigd met verstand en geweten, en behoren zich jegens elkander in een geest van broederschap te gedragen. "
    "Ik wist dat niet, maar we kunnen het nog een keer proberen. Wat heeft hij gezegd toen zij thuis kwam? Er zijn ook veel andere steden die je heel snel met de trein kunt bereiken. "
    "Voor dit werk zijn meer mensen nodig, omdat er maar tijd is tot het einde van het jaar.",
    "sv": "Alla människor är födda fria och lika i värde och rättigheter. De är utrustade med förnuft och samvete och bör handla gentemot varandra i en anda av broderskap. "
    "Jag visste inte det, men vi kan försöka en gång till. Vad sade han när hon kom hem? Det finns också många andra städer som man kan nå mycket snabbt med tåg.",
    "da": "Alle mennesker er født frie og lige i værdighed og rettigheder. De er udstyret med fornuft og samvittighed, og de bør handle mod hverandre i en broderskabets ånd. "
    "Jeg vidste det ikke, men vi kan prøve en gang til. Hvad sagde han, da hun kom hjem? Der er også mange andre byer, som man kan nå meget hurtigt med toget.",
    "pl": "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa. "
    "Nie wiedziałem o tym, ale możemy spróbować jeszcze raz. Co on powiedział, kiedy wróciła do domu? Jest też wiele innych miast, do których można bardzo szybko dojechać pociągiem.",
    "cs": "Všichni lidé rodí se svobodní a sobě rovní co do důstojnosti a práv. Jsou nadáni rozumem a svědomím a mají spolu jednat v duchu bratrství. "
    "Nevěděl jsem to, ale můžeme to zkusit ještě jednou. Co řekl, když přišla domů? Je také mnoho jiných měst, kam se dá velmi rychle dojet vlakem.",
    "hr": "Sva ljudska bića rađaju se slobodna i jednaka u dostojanstvu i pravima. Ona su obdarena razumom i sviješću i trebaju jedna prema drugima postupati u duhu bratstva. "
    "Nisam to znao, ali možemo pokušati još jednom. Što je rekao kad je došla kući? Ima i mnogo drugih gradova do kojih se vlakom može doći vrlo brzo.",
    "fi": "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. "
    "En tiennyt sitä, mutta voimme yrittää vielä kerran. Mitä hän sanoi, kun vaimo tuli kotiin? On myös monia muita kaupunkeja, joihin pääsee junalla hyvin nopeasti.",
    "hu": "Minden emberi lény szabadon születik és egyenlő méltósága és joga van. Az emberek, ésszel és lelkiismerettel bírván, egymással szemben testvéri szellemben kell hogy viseltessenek. "
    "Nem tudtam erről, de megpróbálhatjuk még egyszer. Mit mondott, amikor a felesége hazajött? Sok más város is van, ahová vonattal nagyon gyorsan el lehet jutni.",
    "tr": "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler. "
    "Bunu bilmiyordum, ama bir kez daha deneyebiliriz. O eve geldiğinde ne dedi? Trenle çok hızlı gidilebilen başka birçok şehir de var.",
    "id": "Semua orang dilahirkan merdeka dan mempunyai martabat dan hak-hak yang sama. Mereka dikaruniai akal dan hati nurani dan hendaknya bergaul satu sama lain dalam semangat persaudaraan. "
    "Saya tidak tahu tentang itu, tetapi kita bisa mencoba sekali lagi. Apa yang dia katakan ketika istrinya pulang? Ada juga banyak kota lain yang dapat dicapai dengan kereta api.",
    "vi": "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền lợi. Mọi con người đều được tạo hoá ban cho lý trí và lương tâm và cần phải đối xử với nhau trong tình anh em. "
    "Tôi không biết điều đó, nhưng chúng ta có thể thử lại một lần nữa.",
}
